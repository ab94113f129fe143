"""DataFrame -> DataFrame steps of a cycle and the reports built on them."""
