"""Sync and audit the links between stored profiles and their marketplace listings."""
