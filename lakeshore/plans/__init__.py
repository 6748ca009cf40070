"""Jobs composed from the operators. Each job takes a session and the folder of input tables."""
