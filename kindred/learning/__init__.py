"""Models trained on ratings: score prediction, affinity, completion and user clustering."""
