"""DataFrame -> DataFrame building blocks: bars, momentum, universes, estimates, solvers, orders."""
