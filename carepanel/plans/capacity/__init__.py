"""Area-level capacity jobs: beds, staff, registered patients and social care."""
