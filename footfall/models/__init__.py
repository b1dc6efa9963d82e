"""Models trained on device activity."""
