"""Dashboard reports: leaderboards, measures, splits and estimates."""
