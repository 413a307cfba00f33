"""Jobs that combine operators and storage to process the event and customer feeds."""
