SELECT arrival_no, kind, last_update IS NOT NULL AS readable, last_update FROM polls
