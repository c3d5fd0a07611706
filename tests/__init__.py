"""Tests for the gradedesk library."""
