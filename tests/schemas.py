"""Expected output schemas for each plan."""

_ATTRIBUTE_FIELDS = ", ".join(f"attr_{attr} string" for attr in range(48))
