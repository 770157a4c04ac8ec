SELECT created_mark, resolution_mark FROM marks
