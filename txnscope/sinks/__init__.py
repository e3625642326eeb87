"""Writers for zones, the manifest, exports and the run summary."""
