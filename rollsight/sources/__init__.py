"""Readers: report rows, report files and archives, and the stored state."""
