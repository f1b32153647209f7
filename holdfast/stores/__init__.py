"""Persistent tables that are updated incrementally, applying each batch exactly once."""
