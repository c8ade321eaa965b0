$task_durations
