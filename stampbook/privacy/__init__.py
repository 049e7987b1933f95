"""Jobs that erase or mask personal data in stored tables and exports."""
