"""Continuous loads: landed files applied as they arrive, with restartable state."""
