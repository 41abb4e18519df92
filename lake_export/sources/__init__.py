"""Dataset scans."""
