"""Models trained on posts and their human-assigned verdicts."""
