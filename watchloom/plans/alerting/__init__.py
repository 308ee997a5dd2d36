"""Alert routing, throttling and follow-up."""
