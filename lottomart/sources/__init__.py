"""Reading raw inputs and writing curated outputs."""
