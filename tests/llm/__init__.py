"""Tests of the corpus queries."""
