"""DataFrame -> DataFrame operators over all companies at once."""
