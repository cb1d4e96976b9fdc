"""DataFrame -> DataFrame operators over meter readings and their results."""
