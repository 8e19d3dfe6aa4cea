"""The rated catalog of all films and series, and its links to the trending titles."""
