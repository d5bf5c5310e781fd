"""Train model mixtures that keep every group's error low."""
