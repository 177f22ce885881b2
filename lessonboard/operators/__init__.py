"""DataFrame-to-DataFrame operators over the lesson log and schedule."""
