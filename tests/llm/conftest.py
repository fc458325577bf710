"""These tests share the session of the other tests."""
