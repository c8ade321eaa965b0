$file_events
