"""Models built on the views: adjusted ratings, predictions, clustering and uncertainty estimates."""
