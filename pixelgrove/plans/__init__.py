"""End-to-end batch jobs composed of sources and operators."""
