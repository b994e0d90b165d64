"""Inputs of the panel: recorded or live REST answers, JSON array files, order books."""
