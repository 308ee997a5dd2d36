"""DataFrame-to-DataFrame operators. They do not read or write tables; ``plans`` composes them into jobs."""
