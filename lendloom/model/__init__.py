"""Neural classifier for default prediction: data-parallel training, table persistence, and scoring."""
