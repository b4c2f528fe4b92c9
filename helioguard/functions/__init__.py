"""Column-level helpers shared by the operators: name sanitising, locale
numbers, timestamp formats and the plant-wide constants they rely on."""
