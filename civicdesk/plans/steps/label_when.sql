SELECT unique_key,
       if(status = 'Closed', 'Closed', 'Not Closed') AS status_closed,
       if(resolution_action_updated_date IS NULL, 'Unresolved', 'Resolved') AS resolved,
       if(closed_date IS NULL, 'No Closed Date', 'Closed Date Present') AS closed_date_present
FROM stored_requests
