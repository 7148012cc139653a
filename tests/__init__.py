"""Tests for the carelens library."""
