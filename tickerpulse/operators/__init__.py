"""DataFrame -> DataFrame operators: each is one unit of work of the features, labels, loads and intakes."""
