"""Lineup tracking from play-by-play data alone, for games without a rotation feed."""
