"""Declarations of event leaf fields and the columns derived from them."""
