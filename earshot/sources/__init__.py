"""Readers for the play store, upload listings and history-file bodies."""
