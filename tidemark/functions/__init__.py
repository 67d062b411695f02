"""Column functions: the strict JSON codec and the keyed-sink partitioner."""
