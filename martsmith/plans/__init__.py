"""Composed models and whole builds."""
