"""The prepared layers that analysts query."""
