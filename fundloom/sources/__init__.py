"""Readers for the input tables, XML files, code list, price files and manager lists."""
