"""Test helpers: sample data, reference implementations and assertions."""
