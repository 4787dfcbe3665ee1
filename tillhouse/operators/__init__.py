"""Skew-resistant DataFrame operators that return exact results and keep tasks balanced on hot keys."""
