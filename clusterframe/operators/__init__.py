"""DataFrame operators for feature preparation, initialization, training, scoring and inspection."""
