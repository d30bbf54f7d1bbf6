"""DataFrame -> DataFrame operators for the kitchen and the point of sale."""
