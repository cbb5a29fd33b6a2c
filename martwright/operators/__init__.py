"""Schema-agnostic DataFrame operators with no temperature- or upload-specific logic."""
