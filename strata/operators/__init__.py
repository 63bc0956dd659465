"""DataFrame -> DataFrame building blocks: cleaning, relational helpers,
data-quality checks and profiling."""
