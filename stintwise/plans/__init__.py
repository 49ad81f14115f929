"""Core query plans that transform raw feeds into actions, stints and the four analysis views.

Each plan is a lazy DataFrame transformation. ``League`` wires them together.
"""
