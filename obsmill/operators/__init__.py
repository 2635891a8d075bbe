"""DataFrame transformations: the processing stages and the building blocks they share."""
