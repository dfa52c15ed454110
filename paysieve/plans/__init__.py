"""Idempotent multi-step jobs that read and write stored tables."""
