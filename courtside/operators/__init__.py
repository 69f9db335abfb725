"""DataFrame transformations, each of which processes any number of games at once."""
