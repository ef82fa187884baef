"""Tests for the trailsift library."""
