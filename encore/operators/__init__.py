"""DataFrame -> DataFrame building blocks. Operators take no paths, read no
clock and collect no rows; days and instants are arguments."""
