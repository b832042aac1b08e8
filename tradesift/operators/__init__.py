"""DataFrame operators: classification, marts, checks, reports, history and profiling."""
