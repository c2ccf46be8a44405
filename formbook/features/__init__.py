"""Football features implemented as DataFrame transformations."""
