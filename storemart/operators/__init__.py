"""DataFrame -> DataFrame operators: staging, modelling, checks, profiling and measures."""
