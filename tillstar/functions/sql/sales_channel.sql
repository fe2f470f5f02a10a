if($value = 'Web Portal', 'Web', 'Offline')
