"""Secret scanning: detect credentials by regex, and keys and tokens by their decoded structure."""
