"""Readers and validators that turn files, messages and raw tables into typed rows."""
