"""Knowledge base maintenance and search."""
