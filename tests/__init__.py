"""Tests for the library. All numbers, stations and log lines are synthetic."""
