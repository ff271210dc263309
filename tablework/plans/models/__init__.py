"""ML scoring and segmentation jobs. Each job saves its model and reloads it for scoring."""
