"""Virtual-card activity: provider metrics and a decline prediction model."""
