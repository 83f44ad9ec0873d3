"""Jobs composed from the operators: the route load and its reports."""
