"""DataFrame-to-DataFrame building blocks of the usage report and its analyses."""
